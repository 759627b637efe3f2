"""Preparing text for language-model training: filtering, deduplication, tokens, packing and search."""

from tallybus.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)
