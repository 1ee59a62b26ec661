"""The fifty data quality checks on the clean tables, the quality gate, and warehouse constraint audits."""
