"""Preparing text for language-model training: filtering, de-duplication, scans, tokens, scores and chat data."""
