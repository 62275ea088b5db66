"""Pipeline specs: validation and the plan a spec describes."""

__all__ = [
    
    
]
