"""Reports and models over decoded transactions and blocks."""
