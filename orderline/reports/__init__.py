"""Business reports on delivery performance and profitability."""
