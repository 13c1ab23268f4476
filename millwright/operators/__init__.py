"""DataFrame → DataFrame operators; each works on batch and, where it makes
sense, on streaming DataFrames."""
