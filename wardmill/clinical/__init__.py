"""The registry's clinical definitions of visits, orders, scores and substances."""
