"""Customer analytics: cohorts, repurchase intervals, category affinity, identity resolution and reach."""
