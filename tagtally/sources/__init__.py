"""Readers for the catalog tables and the raw JSON export."""

from tagtally.sources.tables import Catalog, read_games, read_game_docs, read_pair_store, read_word_store

__all__ = [
    "Catalog",
    "read_games",
    "read_game_docs",
    "read_pair_store",
    "read_word_store",
]
