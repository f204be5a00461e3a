"""Internal rates of return (IRR) for funds, pools, investors and deals, in CHF."""
