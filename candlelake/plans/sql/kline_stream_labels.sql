{{forward_returns}}
