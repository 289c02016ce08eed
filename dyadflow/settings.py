"""Default parameters of the early-warning jobs.

These are the tuned defaults of the early-warning jobs.  Every operator takes
them as keyword arguments, so a caller can override any of them without
touching the library.
"""

from __future__ import annotations

import datetime as _dt

# Country codes the early-warning jobs keep (both actors of an event must be
# among them).
WATCHED_CODES = ("ISR", "IRN", "RUS", "UKR", "IND", "PAK", "CHN", "TWN")

# Day the look-back window ends and how many days it reaches back.
DEFAULT_AS_OF = _dt.date(2024, 6, 30)
DAYS_BACK = 180

# Marker that identifies event-export files in the feed's master list.
EXPORT_MARKER = "export.CSV.zip"

# 0-based tab-separated field positions of the seven fields the jobs read:
# day, actor 1 country, actor 2 country, class, impact score, mentions, tone.
# JOB_LAYOUT is the layout the jobs were built with; CODEBOOK_LAYOUT takes
# class, impact score and mentions from the public event codebook positions.
LAYOUT_FIELDS = ("sql_date", "actor1_code", "actor2_code", "quad_class",
                 "goldstein", "num_mentions", "avg_tone")
JOB_LAYOUT = (1, 7, 17, 30, 31, 32, 34)
CODEBOOK_LAYOUT = (1, 7, 17, 29, 30, 31, 34)

# Event classes at or above this value are conflict (3 verbal, 4 material).
CONFLICT_MIN_CLASS = 3

# Trailing and forward window lengths, in days of the dense panel.
SUM_WINDOWS = (3, 7, 14)
MEAN_WINDOW = 7
BASELINE_WINDOW = 30
BASELINE_SCALE = 7
HORIZON = 7

# Two-rule escalation label: breakout growth over the dampened baseline and
# the hostility floor on next-week tone; quantiles that set alpha and the
# critical weekly volume.
GAMMA = 0.40
T_CRITICAL = -4.0
Q_ALPHA = 0.5
Q_CRITICAL = 0.75

# Older label rules kept for comparison.
FIXED_ALPHA = 35.0
CRASH_DELTA = 1.5
CRASH_T_CRITICAL = -5.0
CRASH_MIN_VOLUME = 25
SIGMA_K = 2.0

# Risk report: alert level, list length, explained pairs, threat tier edges.
ALERT_LEVEL = 0.25
TOP_K = 20
EXPLAIN_K = 10
TIER_EDGES = (0.15, 0.35, 0.65)

# Boosted-tree classifier settings.
N_TREES = 100
MAX_DEPTH = 4
LEARNING_RATE = 0.1
SEED = 42
N_FOLDS = 5

# Feature order of the risk model: the 13 feature-table columns followed by
# the two pair statistics.
MODEL_FEATURES = (
    "total_events", "conflict_events", "avg_goldstein", "avg_tone",
    "total_mentions", "events_3d_sum", "events_7d_sum", "events_14d_sum",
    "tone_7d_mean", "goldstein_7d_mean", "goldstein_momentum", "tone_7d_std",
    "baseline_weekly", "pair_freq", "pair_rate",
)

# Float results closer to zero than this are reported as exactly zero, so the
# order of a floating-point sum cannot flip a sign or a comparison.
ZERO_TOLERANCE = 1e-9


def cutoff_text(as_of: _dt.date = DEFAULT_AS_OF, days_back: int = DAYS_BACK) -> str:
    """The look-back cutoff day as ``yyyyMMdd`` text, compared as text."""
    return (as_of - _dt.timedelta(days=days_back)).strftime("%Y%m%d")
