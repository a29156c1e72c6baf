"""Customer, seller and rating analytics that supplement the daily report."""
