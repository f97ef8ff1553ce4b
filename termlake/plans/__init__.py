"""Jobs that combine operators, write their results and publish them."""
