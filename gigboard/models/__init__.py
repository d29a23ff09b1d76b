"""Models trained on the archive, as opposed to hand-written rules."""
