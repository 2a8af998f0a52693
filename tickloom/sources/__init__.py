"""Storage layer: landing directories, the tick store, snapshots and catalog tables."""
