SELECT * FROM {merchant_pnl}
