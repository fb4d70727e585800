"""Group the spelling variants of a word under its canonical form."""
