"""DataFrame transformations that turn raw reviews into training text."""
