"""Analytics on the event tables for workers, requests, client sessions and message queues."""
