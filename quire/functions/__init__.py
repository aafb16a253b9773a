"""Column-expression building blocks: text, HTML scopes and URLs."""
