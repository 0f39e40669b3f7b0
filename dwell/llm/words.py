"""What counts as a word: a run of characters other than space and the control characters 9 to 13."""

WORD = r"[^\x20\x09-\x0D]+"
