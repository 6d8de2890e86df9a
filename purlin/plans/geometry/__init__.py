"""Validation and reconstruction of roof geometry from points, edges and rings."""
