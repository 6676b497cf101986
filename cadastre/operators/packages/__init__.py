"""Extract and analyze metadata from ETL package XML."""
