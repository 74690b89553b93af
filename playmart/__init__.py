"""A Spark data warehouse that builds a star schema, audits, reports and models from raw JSON listening data."""
