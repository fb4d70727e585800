"""Exact substring deduplication that avoids shuffling every window in the corpus.

Both operators follow the same three steps. First, each window is assigned a content-defined anchor, usually shared
with adjacent windows; a window whose anchor occurs only once is unique. Next, the remaining candidates are verified
and false positives are discarded. Finally, the text covered by the confirmed duplicate windows is removed.
"""
