"""Data quality audits that explain which rows the jobs drop, duplicate or reject."""
