"""DataFrame operators of the company-risk pipeline."""
