"""Training-data operators: archiving, counting, classifying, cleaning,
de-duplicating and sharding a text corpus.  ``queries`` holds one runnable job
per operator."""
