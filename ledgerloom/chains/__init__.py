"""Decoders for each ledger family.

Each module defines its family's response layouts and the functions that transform their records into
tables. Every block layout yields at least the columns from :func:`ledgerloom.chains.blocks.build_block_fields`.
"""
