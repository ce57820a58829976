"""Multi-step jobs: warehouse loads, live views, the full refresh and the order-feed merge."""
