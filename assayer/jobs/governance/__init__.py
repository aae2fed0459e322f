"""Store, review, promote and test rules, and monitor schema drift."""
