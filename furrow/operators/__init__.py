"""Building blocks of the views: snapshots, offers, weeks, lookups, totals, shares, prices, sales."""
