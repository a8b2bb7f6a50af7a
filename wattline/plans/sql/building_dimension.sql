SELECT sitename, square_meters, campusname FROM dim
