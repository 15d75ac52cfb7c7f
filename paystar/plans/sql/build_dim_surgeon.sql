-- include: _star
SELECT * FROM dim_surgeon
