"""Order-book analysis: quotes, alerts, liquidity, feed health and cross rates."""
