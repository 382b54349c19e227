"""Forum monitoring: parse pages, then track, label and archive posts."""
