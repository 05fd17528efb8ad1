"""Preparing text corpora for language-model training: cleaning, de-duplication,
decontamination, language and quality models, web archives and tokenization."""
