"""Row-level alerting rules.

Rules are defined as SQL, as Python functions, or as address and amount conditions in a rule store.
"""
