"""Reusable column expressions for the game logic. Nothing here reads data or triggers a shuffle."""
