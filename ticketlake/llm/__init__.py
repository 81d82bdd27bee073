"""Preparation of language-model training text: cleaning, scoring, de-duplication, packing and tokenising."""
