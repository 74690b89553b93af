"""Data quality audits that detect and quantify issues in the raw files, staging tables and star schema."""
