"""Operators for preparing text corpora: filtering, de-duplication, decontamination, chat
formatting, sharding and tokenization. Nothing else in the library depends on them."""
