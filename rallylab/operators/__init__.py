"""DataFrame-to-DataFrame transformations. They accept unordered logs and count duplicate rows once."""
