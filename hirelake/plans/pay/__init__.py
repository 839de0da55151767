"""Pay statistics by employer, area and title."""
