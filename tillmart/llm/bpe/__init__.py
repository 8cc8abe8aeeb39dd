"""Byte-pair encoding with a compiled lexicon of frequent words. See :class:`tillmart.llm.bpe.codec.Codec`."""
