"""Operators that turn a text corpus into LLM training data. The rest of `tickertone` does not depend on them."""
