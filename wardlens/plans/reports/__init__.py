"""Reports on the warehouse fact tables.

Each report is a function of denormalized fact rows, with names in place of surrogate keys. The jobs
here derive those rows from the raw tables without generating keys; ``stored`` runs the same
functions on a persisted warehouse.
"""
