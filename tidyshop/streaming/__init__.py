"""The cleaning rules applied to raw files arriving as a stream."""
