"""Traffic analysis for the road network: corridors, queues, congestion and its causes."""
