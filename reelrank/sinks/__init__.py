"""Writers: file exports and published keyed tables."""
