SELECT * RENAME (investor_region AS region) FROM investors
