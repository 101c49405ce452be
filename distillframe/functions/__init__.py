"""Column expressions for text, tokens, prompts and chat turns."""
