"""Exchange rates and the net income in roubles derived from them."""
