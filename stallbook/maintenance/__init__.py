"""Jobs that keep derived data in sync with source changes: stock, ratings, invoices, alerts and revenue."""
