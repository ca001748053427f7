"""Preparation of text corpora for language-model training: cleaning, duplicate
removal, decontamination, classification, scoring and packing of documents."""
