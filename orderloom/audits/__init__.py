"""Read-only audits that explain which rows a load keeps, drops and rejects."""
