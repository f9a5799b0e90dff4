"""Column-level building blocks: text normalisation, stemming, label lookups and hashing."""
