"""End-to-end plans: the topic map, the growth map and queries over them."""
