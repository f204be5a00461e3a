"""Treasury analytics: cash flow settlement (notice, due and payment dates) and currency conversion at market rates."""
