"""Default example arguments for queries called with only a data directory."""

KEYWORDS = "deep,learning"
HISTORY = (1, 6)
HISTORY_KEYS = ("ca0097116279a7d7", "7be2226fc59cffd1")
PAPER_ID = 6

# Cutoff date for time-based splits in refreshes and holdout evaluation.
CUTOFF = "2024-10-01"

SEED = 42
