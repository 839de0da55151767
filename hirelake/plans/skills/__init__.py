"""Analysis of the skills that employers list in full vacancy descriptions."""
