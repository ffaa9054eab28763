"""Column-level building blocks: text normalisation, tokenisation, stemming and markup rendering."""
