"""ETL from raw invoice lines to a star schema: cleaning, staging, dimensions and the fact table."""
