"""Preparing text, pages, chats and vectors as language-model training data."""
