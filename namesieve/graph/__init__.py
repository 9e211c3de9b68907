"""Graph algorithms on names and parties: clustering, community detection and indirect exposure."""
