"""Preparation of text corpora for language models: filtering, near
duplicates, decontamination, personal data, secrets, formatting, mixing and
search.  Every module holds one operator, DataFrame in and DataFrame out,
and the report job that applies it to a folder of landed tables."""
