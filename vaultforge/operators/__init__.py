"""DataFrame-to-DataFrame operators: staging, row changes, hubs, links, satellites."""
