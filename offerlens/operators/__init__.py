"""DataFrame-to-DataFrame operators over offers, summaries, requests and clicks."""
