"""Library tests. All phone numbers and rows they build are synthetic."""
