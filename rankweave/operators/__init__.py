"""Relational building blocks: latest-version dedup, lag and growth, scores, distributed ranks, documents."""
